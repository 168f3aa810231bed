SELECT month(transactiondate)::INT AS month, count(*) AS deal_count
FROM parcel_deals WHERE transactiondate IS NOT NULL GROUP BY ALL
