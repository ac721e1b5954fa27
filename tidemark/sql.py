"""DuckDB statements of what some reports return, used to test them.

Each statement reads the data set's tables registered as views under their
own names and states a report's result independently of the Spark plan.
"""

from __future__ import annotations

from tidemark.operators.ledger_sql import LEDGER_SQL
from tidemark.operators.records_sql import RECORDS_SQL

ORACLE_SQL: dict[str, str] = {**LEDGER_SQL, **RECORDS_SQL}
