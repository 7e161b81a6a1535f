"""Job-offer analytics on Spark: landed API pages to cleaned offer tables,
dimensions and labour-market indicators."""
