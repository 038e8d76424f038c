"""Entry points for all reports and jobs, called as ``plan(spark, folder)`` on a folder of input tables.

A plan selects inputs and arguments and returns a DataFrame; the logic lives in ``operators``, ``jobs`` and
``streaming``. Plans that persist data write to a scratch folder and return the data read back from it, so a plan
never modifies its input.

Each plan with an exact expected result has a ``.sql`` file next to it that computes that result in DuckDB. The tests
compare the two.
"""
