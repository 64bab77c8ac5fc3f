"""Jobs: each reads the tables under a folder, runs its operators and returns a DataFrame.

Every job has the signature ``job(spark, tables_root, **params)``.  Jobs
that write (marts, layers, exports) take their target from the caller or,
when none is given, make a new run folder under the session's shared
checkpoint folder, and return what they wrote as read back.
"""
