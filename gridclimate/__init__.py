"""Gridded climate statistics on Spark.

Daily temperature, precipitation and snow-depth grids are reduced to yearly
metrics per grid point, joined to populated 1 km cells and municipality
boundaries, and published as regional and national series, change maps,
single-day snapshots and comparisons with external series. Every step is a
DataFrame transformation, so Catalyst plans it and Spark distributes it.
"""

__version__ = "0.1.0"
