"""Entry points for running the library's jobs and reports on a dataset folder.

A plan is a function that takes a Spark session and a folder (see ``sources.dataset``) and returns a
DataFrame. Plans that write tables also take a ``warehouse``, which defaults to a new scratch
warehouse in the cluster's shared folder. Every plan is also exposed as a CLI command, with its
docstring as the help text and its remaining parameters as options.

The ``sql`` folder contains unoptimised reference queries that define the exact results for tests.
"""
