"""Spark jobs for governed multi-tenant tables on a sharded fleet.

``sources`` reads exports and writes tables, ``functions`` provides column expressions, ``operators`` and
``streaming`` provide reusable batch and streaming logic, and ``plans`` composes them into jobs.
"""

__version__ = "0.1.0"
