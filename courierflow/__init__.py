"""courierflow: Spark jobs for a restaurant delivery service.

Dispatch of couriers to waiting orders, the order lifecycle and offer timeouts,
courier ratings and balances, weekly settlement with restaurants, boards and
reports, and live positions, all as DataFrame, Spark SQL and Structured
Streaming jobs over whole tables and streams.
"""

__version__ = "0.1.0"
