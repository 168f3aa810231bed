WITH timed AS (
    SELECT *, hour(click_time)::INT AS hour, day(click_time)::INT AS day,
           epoch(date_trunc('second', click_time))::BIGINT AS second
    FROM ad_clicks
), grouped AS (
    SELECT row_no, hour, day,
           count(DISTINCT channel) OVER (PARTITION BY ip) AS x0,
           row_number() OVER (PARTITION BY ip, device, os ORDER BY row_no) - 1 AS x1,
           count(DISTINCT hour) OVER (PARTITION BY ip, day) AS x2,
           count(DISTINCT app) OVER (PARTITION BY ip) AS x3,
           count(DISTINCT os) OVER (PARTITION BY ip, app) AS x4,
           count(DISTINCT device) OVER (PARTITION BY ip) AS x5,
           count(DISTINCT channel) OVER (PARTITION BY app) AS x6,
           row_number() OVER (PARTITION BY ip ORDER BY row_no) - 1 AS x7,
           count(DISTINCT app) OVER (PARTITION BY ip, device, os) AS x8,
           count(*) OVER (PARTITION BY ip, day, hour) AS ip_tcount,
           count(*) OVER (PARTITION BY ip, app) AS ip_app_count,
           count(*) OVER (PARTITION BY ip, app, os) AS ip_app_os_count,
           var_samp(hour) OVER (PARTITION BY ip, day, channel) AS ip_tchan_var,
           var_samp(hour) OVER (PARTITION BY ip, app, os) AS ip_app_os_var,
           var_samp(day) OVER (PARTITION BY ip, app, channel) AS ip_app_channel_var_day,
           avg(hour) OVER (PARTITION BY ip, app, channel) AS ip_app_channel_mean_hour,
           lead(second, 1, 3000000000) OVER (PARTITION BY ip, app, device, os ORDER BY row_no) - second AS next_click
    FROM timed
)
SELECT *, lag(next_click) OVER (ORDER BY row_no) AS next_click_shift FROM grouped
