"""larder: a Spark warehouse for food product catalog dumps.

The package turns large, messy product dumps into typed staging rows, keeps the
newest version of every product, builds category and grade dimensions and
category, brand and country marts, and answers ranking, distribution, freshness
and data-quality questions over them.  File inventories of the landing folder
and the object store are reconciled as Spark jobs, and questions are matched to
catalog descriptions by batch embedding similarity.

Layout:

* ``functions``  -- ``Column -> Column`` cleaning and parsing rules.
* ``operators``  -- generic ``DataFrame -> DataFrame`` building blocks.
* ``sources``    -- readers and writers: record tables, dumps, raw CSV, files.
* ``plans``      -- the product model, marts, questions, checks and jobs.
* ``streaming``  -- incremental staging and fact maintenance.
"""

__version__ = "0.1.0"
