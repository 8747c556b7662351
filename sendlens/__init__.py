"""sendlens: cohort-aware analytics for outbound email programmes on Apache Spark.

The library turns a batch-synced send log, a lead table and a sender registry into a
weekly six-dimension cube (week, cohort, sending platform, recipient class, lead source,
industry), then answers the questions a growth team asks of it: which cohort converts,
which cells are efficient, which sources decay, how large a test must be, and whether the
published totals reconcile with the source tables.

Everything is expressed with DataFrame and Spark SQL operations so that Catalyst plans it
and the work scales with the cluster.  Subpackages:

* ``sources``   - explicit-schema readers, writers and the stored tables that merge sync batches
* ``functions`` - Column builders: classification rules, exact rate rounding, display text
* ``operators`` - DataFrame -> DataFrame building blocks: latest state, eligibility,
                  enrichment, the cube, roll-ups, skew-safe sequence positions
* ``plans``     - the analyses, reconciliation checks, report sections and jobs
* ``streaming`` - Structured Streaming jobs that keep the current tables up to date
"""

__version__ = "0.1.0"
