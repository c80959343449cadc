"""Batch jobs, organized as one package per domain.

In each package, the domain modules define the jobs as DataFrame transformations, ``queries`` runs them on
a directory of input tables, and ``sql`` provides the equivalent DuckDB SQL for the tests.
"""
