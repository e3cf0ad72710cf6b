"""Weekly retail scorecard on Spark.

Builds the weekly business scorecard of a multi-center salon, spa and retail
chain from an invoice-line fact, a daily budget table and small dimensions:
sales, transactions and basket size for week, period and year to date against
last year and budget; regional pivots; top and bottom items and stores; daily
sales; loyalty-tier and partner-loyalty KPIs; operating KPIs; load, merge and
audit jobs. Every report is a DataFrame builder; nothing is collected to the
driver except the few scalars that steer a job (batch lists, dates).
"""

from weekledger.params import ReportParams
from weekledger.session import build_session
from weekledger.sources.tables import Tables, load_tables

__all__ = ["ReportParams", "Tables", "build_session", "load_tables"]
