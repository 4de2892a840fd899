"""orderflow: load messy retail order feeds with Spark.

The package cleans text feeds against a declared order contract, types every
value, keeps the first valid row of each order key in arrival order, sets
duplicates and invalid rows aside with a reason, writes accepted, rejected and
audit tables, and reports profit by order dimensions.  All row work runs as
Spark DataFrame plans.
"""

from orderflow.contract import ORDER_CONTRACT, Contract, FieldSpec

__all__ = ["ORDER_CONTRACT", "Contract", "FieldSpec"]
