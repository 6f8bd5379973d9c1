"""restock: demand forecasting and stock replenishment for a pharmacy chain, on Spark.

The package turns point-of-sale tickets and stock movements into daily sales per
branch and product, fits an automatically selected ARIMA model to every series in
parallel, forecasts demand, and compares it with current stock to size reorders.
Every step is a DataFrame operation; Python runs only inside Spark tasks where the
model arithmetic needs it.
"""

__version__ = "0.1.0"
