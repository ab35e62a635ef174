-- The parts of each sale date, and its age on 2019-01-01.
WITH written AS (
    SELECT house_id, trim(sale_date, ' ') AS typed,
           CASE WHEN regexp_matches(typed, '^[0-9]{8}') THEN [typed[1:4], typed[5:6], typed[7:8]]
                WHEN regexp_full_match(typed, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN list_select(string_split(typed, '/'), [3, 1, 2]) END AS parts
    FROM houses
), dated AS (
    SELECT house_id, if(parts[1] = '0000', NULL, try_cast(array_to_string(parts, '-') AS DATE)) AS sold FROM written
)
SELECT house_id, year(sold)::INTEGER AS sale_year, month(sold)::INTEGER AS sale_month, day(sold)::INTEGER AS sale_day,
       (DATE '2019-01-01' - sold)::INTEGER AS age_days
FROM dated
