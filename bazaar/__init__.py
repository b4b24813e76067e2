"""bazaar: marketplace analytics and batch bookkeeping as Spark DataFrame jobs.

Every operator is a function from DataFrames to DataFrames. Where the original
application answered for one member per request, these operators answer for all
members in one job: the member, seller or product id becomes a grouping or
partitioning key, and per-entity limits become ranked positions.
"""

from bazaar.tables import TABLE_NAMES, load_tables, read_table

__all__ = ["TABLE_NAMES", "load_tables", "read_table"]
