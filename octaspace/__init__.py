"""octaspace: adaptive Z-order octree indexing of 3-D point sets on Apache Spark.

Points are ``(id, x, y, z)`` rows in the unit cube. Every point gets an octree
cell key, a string of base-8 digits (one per level, coarsest first, digit
``x_bit + 2*y_bit + 4*z_bit``), and dense regions are split into deeper cells
until each cell fits a capacity. Everything runs as DataFrame plans: the
builders work on cell histograms and join back to the points once, so the
points themselves are never shuffled once per tree level.

Layout:

* ``octaspace.functions``  column expressions (cell keys, digits, float narrowing)
* ``octaspace.sources``    table readers, the point generator and versioned sinks
* ``octaspace.operators``  DataFrame -> DataFrame operators (histograms, builders, stats)
* ``octaspace.plans``      table jobs taking ``(spark, tables_dir)``
* ``octaspace.streaming``  Structured Streaming jobs over landing feed files
"""

__version__ = "0.1.0"
