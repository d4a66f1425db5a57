"""bolsaflow: a Spark daily job that screens listed stocks by value indicators
and prices the trades investors keep in spreadsheets.

Landed HTML screen pages, JSON quote lists and workbook sheets become typed
daily history (silver) and a star schema of calendar, stock, user and
trade-type dimensions with indicator, screen-hit and trade facts (gold).
"""

__version__ = "0.1.0"
