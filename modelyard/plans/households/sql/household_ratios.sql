WITH repaired AS (
    SELECT * REPLACE (
        if(NOT isnan(v2a1), v2a1, 0) AS v2a1, if(NOT isnan(v18q1), v18q1, 0) AS v18q1,
        if(split = 'test' AND rez_esc = 99, 5, if(NOT isnan(rez_esc), rez_esc, 0)) AS rez_esc
    )
    FROM household_members
)
SELECT id, (hogar_adul - hogar_mayor)::DOUBLE AS adult, (hogar_nin + hogar_mayor)::DOUBLE AS dependency_count,
       if(adult = 0 AND dependency_count = 0, 0, dependency_count / nullif(adult, 0)) AS dependency,
       hogar_nin / nullif(hogar_total, 0) AS child_percent,
       hogar_mayor / nullif(hogar_total, 0) AS elder_percent,
       hogar_adul / nullif(hogar_total, 0) AS adult_percent,
       v2a1 / nullif(hogar_adul, 0) AS rent_per_adult,
       v2a1 / nullif(hhsize, 0) AS rent_per_person,
       (hacdor + hacapo) / 2 AS overcrowding,
       (refrig + computer + television)::DOUBLE AS appliances,
       r4h1 / nullif(r4h3, 0) AS boys_in_males,
       r4m1 / nullif(r4m3, 0) AS girls_in_females,
       r4h1 / nullif(hhsize, 0) AS boys_in_total,
       r4m1 / nullif(hhsize, 0) AS girls_in_total,
       r4t1 / nullif(hhsize, 0) AS young_in_total,
       bedrooms / nullif(rooms, 0) AS bedroom_per_room,
       v18q1 / nullif(hhsize, 0) AS tablet_per_person,
       qmobilephone / nullif(hhsize, 0) AS phone_per_person,
       (hogar_nin - r4t1)::DOUBLE AS age_12_19,
       escolari / nullif(age, 0) AS escolari_age,
       v2a1 / nullif(rooms, 0) AS rent_per_room,
       hogar_mayor / nullif(rooms, 0) AS elder_per_room,
       adult / nullif(rooms, 0) AS adult_per_room,
       hogar_nin / nullif(rooms, 0) AS child_per_room,
       r4h3 / nullif(rooms, 0) AS male_per_room,
       r4m3 / nullif(rooms, 0) AS female_per_room,
       hhsize / nullif(rooms, 0) AS person_per_room,
       v2a1 / nullif(bedrooms, 0) AS rent_per_bedroom,
       hogar_mayor / nullif(bedrooms, 0) AS elder_per_bedroom,
       adult / nullif(bedrooms, 0) AS adult_per_bedroom,
       hogar_nin / nullif(bedrooms, 0) AS child_per_bedroom,
       r4h3 / nullif(bedrooms, 0) AS male_per_bedroom,
       r4m3 / nullif(bedrooms, 0) AS female_per_bedroom,
       hhsize / nullif(bedrooms, 0) AS person_per_bedroom,
       rez_esc / nullif(escolari, 0) AS rez_esc_escolari,
       rez_esc / nullif(r4t1, 0) AS rez_esc_r4t1,
       rez_esc / nullif(r4t2, 0) AS rez_esc_r4t2,
       rez_esc / nullif(r4t3, 0) AS rez_esc_r4t3,
       rez_esc / nullif(age, 0) AS rez_esc_age
FROM repaired
