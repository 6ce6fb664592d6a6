"""Project costing and profitability analytics on Spark."""
