"""Row-level expressions that run entirely in the JVM, without Python UDFs.

Short expressions take and return ``Column`` objects. Long formulas are built as Spark SQL strings, which need one JVM
call in total instead of one per operator.
"""
