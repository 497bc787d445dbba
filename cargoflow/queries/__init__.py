"""Ready-made reports over a folder of the stored tables.

Each function takes ``(spark, data_dir)``, reads the tables it needs from that
folder and returns a DataFrame.  Where a report can be stated in plain SQL, the
module also carries that SQL (over views named like the tables) as an
independent statement of the result, used by the test suite.
"""
