"""Default as-of timestamp for the predefined queries.

It is fixed so that query results are reproducible for the same input data.
"""

from datetime import datetime

AS_OF = datetime(2025, 7, 1)
AS_OF_DAY = AS_OF.date()

# Time at which the run on the as-of date fetches from the web sources.
FETCH_TIME = AS_OF.replace(hour=6)
