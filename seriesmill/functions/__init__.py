"""Expression builders for text parsing, calendar arithmetic, ratios, labels and units.

``texts``, ``arrays``, ``strict_json`` and ``units`` take and return SQL strings, because they are nested in
lambda functions, where SQL is both shorter and much faster to pass to Spark. The others use the Column API.
"""
