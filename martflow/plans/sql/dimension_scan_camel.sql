SELECT id, spu_id AS spuId, price, sku_name AS skuName, sku_desc AS skuDesc, weight, tm_id AS tmId,
       category3_id AS category3Id, sku_default_img AS skuDefaultImg, is_sale AS isSale,
       create_time AS createTime
FROM sku_info
