"""Jobs: each reads a store folder and returns one result DataFrame.

A job takes ``(spark, store_dir)`` plus optional parameters. Jobs that write
(loads, exports, snapshots) put their output under a fresh folder in the
shared checkpoint folder unless given an explicit location.
"""
