"""ledgerlake: a Spark-native medallion pipeline and report library for retail invoice lines.

Two exports of the same shop land as CSV files and workbooks. ledgerlake loads them into a
bronze layer, profiles their quality, cleans and merges them into silver while logging rejected
lines, builds a sales star schema in gold, and computes business reports over it. Every step is
a function from DataFrames to DataFrames, so Catalyst plans each job as a whole.
"""

__version__ = "0.1.0"
