-- The categories as they have to come back from their indicators.
SELECT house_id, ms_sub_class::VARCHAR AS ms_sub_class, ms_zoning, alley, neighborhood, bsmt_qual, kitchen_qual,
       fireplace_qu, garage_type, pool_qc, fence, sale_condition
FROM houses
