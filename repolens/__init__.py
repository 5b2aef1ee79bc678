"""repolens: repository recommendations from code-hosting activity, on Spark.

The library turns a snapshot of a code-hosting site (users, repositories,
commits, stars, follows, memberships and language measurements) into ratings,
trains and evaluates alternating-least-squares models on them, and publishes
ranked repository recommendations. It also selects active subsets, profiles
the tables, builds a user/repository property graph and collects README text.

Every operator is a plain ``DataFrame -> DataFrame`` function, so Catalyst
plans the whole job; ``repolens.plans`` wires them into ready-to-run jobs that
take a ``SparkSession`` and the folder holding the tables.
"""

__version__ = "0.1.0"
