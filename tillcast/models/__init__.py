"""Revenue forecasting models: training, selection, persistence and inference.

`selection` fits candidates to the shop-level series and selects the best. `per_series` does the same for each product
or country, with one series per group. `pipelines` fits a single model as a Spark job, either to the shop-level series
or to all series together. Every persistable model has a `transform` method that adds a `prediction` column.
"""
