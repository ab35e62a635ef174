-- The example model's probability for each house, as it is and with features set to zero.
WITH filled AS (
    SELECT house_id, coalesce(gr_liv_area, 0)::DOUBLE * coalesce(overall_qual, 0) / 5000 AS size_part,
           coalesce(garage_cars, 0) / 2 AS garage_part,
           unnest(['gr_liv_area', 'overall_qual', 'garage_cars', 'all']) AS zeroed
    FROM houses
), scored AS (
    SELECT house_id, zeroed, 1 / (1 + exp(3 - size_part - garage_part)) AS p,
           1 / (1 + exp(3 - CASE zeroed WHEN 'all' THEN 0 WHEN 'garage_cars' THEN size_part ELSE garage_part END)) AS q
    FROM filled
)
SELECT house_id, zeroed, [1 - p, p] AS probabilities, q AS ablated_probability, q - p AS difference FROM scored
