"""velostat: bike-share trip analytics on Spark.

Reads monthly trip files, enriches each trip with great-circle distance, rider
age and time-of-day flags, publishes the result per month, and computes monthly
and yearly indicators and report tables as DataFrame transformations that run
over every month at once.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
