"""switchboard: contact-centre data cleaning and KPI analytics on Spark.

The package turns four raw contact-centre tables (interactions, customer
surveys, agent-month performance and team-day schedules) into clean tables,
audits their quality, and computes the service KPIs, monthly trends and
exploratory statistics a dashboard needs.  Every operator is a plain function
from DataFrames (or Columns) to DataFrames, so Catalyst plans the whole chain.
"""

__version__ = "0.1.0"
