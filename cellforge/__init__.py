"""cellforge: single-cell RNA-seq analytics as Spark DataFrame jobs.

A dataset is kept as plain tables -- a long sparse count matrix
``(cell_id, gene_key, value)``, a cell table, a gene table, embeddings and
neighbour edges -- and every operator is a DataFrame-in, DataFrame-out
function.  Per-sample and per-group analyses are grouping keys of one job,
never driver loops, and zeros of the sparse matrix are handled
algebraically instead of being stored.

Sub-packages:

* ``sources``   -- readers and writers (sample sheets, matrix text files,
                   annotation, genome, read tables, sinks).
* ``functions`` -- column helpers: distributed ranking and quantiles,
                   p-values, sequence and CIGAR expressions.
* ``operators`` -- the analysis operators (counting, QC, normalisation,
                   embedding, neighbours, clustering, annotation,
                   differential expression, communication, reads, reports).
* ``plans``     -- composed pipelines and the named jobs that take
                   ``(spark, data_dir)``.
* ``streaming`` -- incremental and streaming maintenance of UMI counts.
"""

__version__ = "0.1.0"
