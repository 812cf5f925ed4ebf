"""Entry points for every job and report, each a function of ``(spark, data_dir)``.

A plan never modifies the input dataset. Jobs write to a sandbox, and the plan returns their
output. Plans that publish a report or save a model accept a ``warehouse`` directory to write to
instead. Dates are keyword arguments whose defaults suit a dataset from spring 2024.
"""
