"""Reference SQL for queries whose result plain SQL can state, over the input tables as views.

Used by the tests to compare each job with an independent formulation.
"""

FLAG_GENES = """
SELECT gene_key, gene_symbol,
       coalesce(starts_with(gene_symbol, 'MT-'), false) AS mt,
       coalesce(starts_with(gene_symbol, 'RPS') OR starts_with(gene_symbol, 'RPL'), false) AS ribo,
       coalesce(regexp_matches(gene_symbol, '^HB[^(P)]'), false) AS hb
FROM features
"""

FASTQ_OVERREPRESENTED = """
WITH per AS (SELECT file_name, seq, count(*) AS n FROM fastq_records GROUP BY file_name, seq),
     tot AS (SELECT file_name, count(*) AS t FROM fastq_records GROUP BY file_name)
SELECT per.file_name, seq, CAST(n AS BIGINT) AS n, n / t AS share
FROM per JOIN tot USING (file_name) WHERE n / t >= 0.001
"""

UNMAPPED_READS = """
SELECT read_key, mate, sample, file_name, header, seq, qual FROM fastq_records
WHERE read_key NOT IN (SELECT read_key FROM alignments)
"""

BUILD_PLATE_SAMPLESHEET = """
WITH files AS (SELECT DISTINCT file_name FROM fastq_records),
wells AS (
  SELECT DISTINCT * FROM plate_sheet WHERE control = false
),
ok AS (
  SELECT w.*, w.sample_id || '_R1.fastq.gz' AS f1, w.sample_id || '_R2.fastq.gz' AS f2 FROM wells w
  WHERE w.sample_id || '_R1.fastq.gz' IN (SELECT file_name FROM files)
    AND w.sample_id || '_R2.fastq.gz' IN (SELECT file_name FROM files)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY sample_id ORDER BY sample_plate, meta_condition) AS r FROM ok
)
SELECT sample_id AS sample, f1 AS fastq_1, f2 AS fastq_2, sample_plate AS plate, meta_condition AS cond_group
FROM ranked WHERE r = 1
"""


# Shared steps of the droplet counting chain: barcode correction, UMI
# resolution, cell calling and the combined called-cell matrix.
COUNTING_STEPS = r"""
obs AS (SELECT sample, barcode, count(*) AS n_records FROM umi_records GROUP BY sample, barcode),
wl AS (SELECT DISTINCT barcode FROM barcode_whitelist),
missing AS (SELECT DISTINCT barcode FROM obs WHERE barcode NOT IN (SELECT barcode FROM wl)),
pos AS (SELECT barcode, unnest(generate_series(1, length(barcode))) AS i FROM missing),
cand AS (
  SELECT p.barcode, substr(p.barcode, 1, p.i - 1) || b.base || substr(p.barcode, p.i + 1) AS cand
  FROM pos p, (VALUES ('A'), ('C'), ('G'), ('T')) b(base)
  WHERE substr(p.barcode, p.i, 1) <> b.base
),
hits AS (
  SELECT c.barcode, count(DISTINCT w.barcode) AS n_hits, min(w.barcode) AS hit
  FROM cand c JOIN wl w ON c.cand = w.barcode GROUP BY c.barcode
),
corr AS (
  SELECT o.sample, o.barcode,
         CASE WHEN o.barcode IN (SELECT barcode FROM wl) THEN o.barcode
              WHEN h.n_hits = 1 THEN h.hit END AS corrected,
         CASE WHEN o.barcode IN (SELECT barcode FROM wl) THEN 'exact'
              WHEN h.n_hits = 1 THEN 'corrected'
              WHEN h.n_hits >= 2 THEN 'ambiguous'
              ELSE 'invalid' END AS status,
         CAST(o.n_records AS BIGINT) AS n_records
  FROM obs o LEFT JOIN hits h USING (barcode)
),
recs AS (SELECT DISTINCT * FROM umi_records),
per_gene AS (
  SELECT r.sample, c.corrected AS barcode, r.umi, r.gene_key, sum(r.n_reads) AS reads
  FROM recs r JOIN corr c ON r.sample = c.sample AND r.barcode = c.barcode
  WHERE c.corrected IS NOT NULL
  GROUP BY r.sample, c.corrected, r.umi, r.gene_key
),
best AS (SELECT sample, barcode, umi, max(reads) AS top FROM per_gene GROUP BY sample, barcode, umi),
winners AS (
  SELECT g.sample, g.barcode, g.umi, min(g.gene_key) AS gene_key, count(*) AS n_top
  FROM per_gene g JOIN best b USING (sample, barcode, umi)
  WHERE g.reads = b.top GROUP BY g.sample, g.barcode, g.umi
),
counts AS (
  SELECT sample, barcode, gene_key, CAST(count(*) AS BIGINT) AS umi_count
  FROM winners WHERE n_top = 1 GROUP BY sample, barcode, gene_key
),
totals AS (SELECT sample, barcode, CAST(sum(umi_count) AS BIGINT) AS total FROM counts GROUP BY sample, barcode),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY sample ORDER BY total DESC, barcode) AS rnk,
         count(*) OVER (PARTITION BY sample) AS n_barcodes
  FROM totals
),
thresholds AS (
  SELECT sample, quantile_cont(total, 0.99) / 10.0 AS threshold FROM ranked WHERE rnk <= 3000 GROUP BY sample
),
calls AS (
  SELECT r.sample, r.barcode, r.total, t.threshold, r.total >= t.threshold AS is_cell, r.rnk, r.n_barcodes
  FROM ranked r JOIN thresholds t USING (sample)
),
x AS (
  SELECT c.barcode || '_' || c.sample AS cell_id, c.sample, c.gene_key, CAST(c.umi_count AS DOUBLE) AS value
  FROM counts c JOIN calls k USING (sample, barcode) WHERE k.is_cell
),
flags AS (
  SELECT gene_key,
         coalesce(starts_with(gene_symbol, 'MT-'), false) AS mt,
         coalesce(starts_with(gene_symbol, 'RPS') OR starts_with(gene_symbol, 'RPL'), false) AS ribo,
         coalesce(regexp_matches(gene_symbol, '^HB[^(P)]'), false) AS hb
  FROM features
),
cell_qc AS (
  SELECT x.cell_id, any_value(x.sample) AS sample,
         CAST(count(*) FILTER (WHERE x.value > 0) AS BIGINT) AS n_genes_by_counts,
         sum(x.value) AS total_counts,
         sum(CASE WHEN f.mt THEN x.value ELSE 0 END) AS total_counts_mt,
         sum(CASE WHEN f.ribo THEN x.value ELSE 0 END) AS total_counts_ribo,
         sum(CASE WHEN f.hb THEN x.value ELSE 0 END) AS total_counts_hb
  FROM x LEFT JOIN flags f USING (gene_key) GROUP BY x.cell_id
)
"""

CORRECT_BARCODES = "WITH " + COUNTING_STEPS + "SELECT sample, barcode, corrected, status, n_records FROM corr"

COUNT_UMIS = "WITH " + COUNTING_STEPS + "SELECT sample, barcode, gene_key, umi_count FROM counts"

CALL_CELLS = "WITH " + COUNTING_STEPS + "SELECT sample, barcode, total, threshold, is_cell FROM calls"

CONCAT_SAMPLES_OUTER = "WITH " + COUNTING_STEPS + "SELECT cell_id, sample, gene_key, value FROM x"

UMI_TOTALS_PER_GENE = "WITH " + COUNTING_STEPS + """
SELECT sample, gene_key, CAST(sum(umi_count) AS BIGINT) AS umi_count,
       CAST(count(*) FILTER (WHERE umi_count > 0) AS BIGINT) AS cells
FROM counts GROUP BY sample, gene_key
"""

BARCODE_RANK_KNEE = "WITH " + COUNTING_STEPS + """,
grid AS (SELECT DISTINCT CAST(round(pow(10, k / 20.0)) AS BIGINT) AS g FROM range(0, 200) t(k))
SELECT sample, CAST(rnk AS BIGINT) AS rank, barcode, total, is_cell FROM calls
WHERE rnk = 1 OR rnk = n_barcodes OR rnk IN (SELECT g FROM grid)
"""

CELL_QC_METRICS = "WITH " + COUNTING_STEPS + """
SELECT cell_id, sample, n_genes_by_counts, total_counts,
       ln(1 + n_genes_by_counts) AS log1p_n_genes_by_counts, ln(1 + total_counts) AS log1p_total_counts,
       total_counts_mt, total_counts_ribo, total_counts_hb,
       100 * total_counts_mt / total_counts AS pct_counts_mt,
       100 * total_counts_ribo / total_counts AS pct_counts_ribo,
       100 * total_counts_hb / total_counts AS pct_counts_hb
FROM cell_qc
"""

GENE_QC_METRICS = "WITH " + COUNTING_STEPS + """,
n_s AS (SELECT sample, count(DISTINCT cell_id) AS n FROM x GROUP BY sample),
g AS (
  SELECT sample, gene_key, CAST(count(*) FILTER (WHERE value > 0) AS BIGINT) AS n_cells_by_counts,
         sum(value) AS total_counts
  FROM x GROUP BY sample, gene_key HAVING count(*) FILTER (WHERE value > 0) > 0
)
SELECT g.sample, g.gene_key, g.n_cells_by_counts, g.total_counts / n_s.n AS mean_counts, g.total_counts,
       100 * (1 - g.n_cells_by_counts / n_s.n) AS pct_dropout_by_counts,
       ln(1 + g.total_counts / n_s.n) AS log1p_mean_counts, ln(1 + g.total_counts) AS log1p_total_counts
FROM g JOIN n_s USING (sample)
"""

SAMPLE_QC_SUMMARY = "WITH " + COUNTING_STEPS + """,
genes AS (SELECT sample, CAST(count(DISTINCT gene_key) AS BIGINT) AS n_genes FROM x WHERE value > 0 GROUP BY sample)
SELECT q.sample, CAST(count(*) FILTER (WHERE n_genes_by_counts > 0) AS BIGINT) AS n_cells,
       any_value(genes.n_genes) AS n_genes,
       median(n_genes_by_counts) AS median_genes_per_cell,
       median(100 * total_counts_mt / total_counts) AS median_pct_mt
FROM cell_qc q JOIN genes USING (sample) GROUP BY q.sample
"""

TOP_GENE_SHARE = "WITH " + COUNTING_STEPS + """,
r AS (
  SELECT cell_id, value, row_number() OVER (PARTITION BY cell_id ORDER BY value DESC) AS rn,
         sum(value) OVER (PARTITION BY cell_id) AS tot
  FROM x WHERE value > 0
)
SELECT cell_id,
       100 * sum(value) FILTER (WHERE rn <= 50) / any_value(tot) AS pct_counts_in_top_50_genes,
       100 * sum(value) FILTER (WHERE rn <= 100) / any_value(tot) AS pct_counts_in_top_100_genes,
       100 * sum(value) FILTER (WHERE rn <= 200) / any_value(tot) AS pct_counts_in_top_200_genes,
       100 * sum(value) FILTER (WHERE rn <= 500) / any_value(tot) AS pct_counts_in_top_500_genes
FROM r GROUP BY cell_id
"""

QUANT_QC_SUMMARY = "WITH " + COUNTING_STEPS + """,
s_rec AS (SELECT sample, CAST(count(*) AS BIGINT) AS n_records FROM umi_records GROUP BY sample),
s_reads AS (SELECT sample, CAST(sum(n_reads) AS BIGINT) AS n_reads FROM recs GROUP BY sample),
s_bc AS (SELECT sample, CAST(count(DISTINCT corrected) AS BIGINT) AS n_barcodes FROM corr GROUP BY sample),
s_umi AS (
  SELECT sample, CAST(sum(umi_count) AS BIGINT) AS n_umis, CAST(count(DISTINCT gene_key) AS BIGINT) AS n_genes
  FROM counts GROUP BY sample
),
s_cells AS (
  SELECT sample, CAST(count(*) FILTER (WHERE is_cell) AS BIGINT) AS n_cells,
         sum(total) FILTER (WHERE is_cell) AS cell_umis, median(total) FILTER (WHERE is_cell) AS med
  FROM calls GROUP BY sample
)
SELECT s_rec.sample, n_records, n_reads, coalesce(n_barcodes, 0) AS n_barcodes, coalesce(n_umis, 0) AS n_umis,
       coalesce(n_genes, 0) AS n_genes, coalesce(n_cells, 0) AS n_cells,
       coalesce(cell_umis, 0) / n_umis AS frac_umis_in_cells, med AS median_umis_per_cell,
       coalesce(n_cells, 0) AS knee_rank
FROM s_rec JOIN s_reads USING (sample) LEFT JOIN s_bc USING (sample) LEFT JOIN s_umi USING (sample)
LEFT JOIN s_cells USING (sample)
"""

JOIN_CELL_METADATA = "WITH " + COUNTING_STEPS + """,
sheet AS (
  SELECT sample,
         string_agg(DISTINCT cond_group, ',' ORDER BY cond_group) AS cond_group,
         string_agg(DISTINCT donor, ',' ORDER BY donor) AS donor,
         string_agg(DISTINCT tissue, ',' ORDER BY tissue) AS tissue,
         string_agg(DISTINCT merge_name, ',' ORDER BY merge_name) AS merge_name
  FROM sample_sheet GROUP BY sample
)
SELECT c.barcode || '_' || c.sample AS cell_id, c.sample, coalesce(s.merge_name, c.sample) AS sample_merged,
       s.cond_group, s.donor, s.tissue
FROM calls c LEFT JOIN sheet s USING (sample) WHERE c.is_cell
"""

# Sample sheet rules, one error row per violated (line, rule).
SHEET_ERRORS = r"""
lines AS (SELECT row_number() OVER () AS line_id, * FROM sample_sheet),
mixed AS (
  SELECT sample FROM lines GROUP BY sample
  HAVING count(*) FILTER (WHERE fastq_2 IS NULL) > 0 AND count(*) FILTER (WHERE fastq_2 IS NOT NULL) > 0
),
errors AS (
  SELECT line_id, sample, fastq_1, 'sample_missing' AS rule FROM lines WHERE sample IS NULL OR sample = ''
  UNION ALL
  SELECT line_id, sample, fastq_1, 'sample_space' FROM lines WHERE regexp_matches(sample, '\s')
  UNION ALL
  SELECT line_id, sample, fastq_1, 'fastq_1_pattern' FROM lines
  WHERE fastq_1 IS NULL OR NOT regexp_full_match(fastq_1, '\S+\.f(ast)?q\.gz')
  UNION ALL
  SELECT line_id, sample, fastq_1, 'fastq_2_pattern' FROM lines
  WHERE fastq_2 IS NOT NULL AND NOT regexp_full_match(fastq_2, '\S+\.f(ast)?q\.gz')
  UNION ALL
  SELECT line_id, sample, fastq_1, 'group_missing' FROM lines WHERE cond_group IS NULL
  UNION ALL
  SELECT line_id, sample, fastq_1, 'endedness' FROM lines WHERE sample IN (SELECT sample FROM mixed)
)
"""

VALIDATE_SAMPLE_SHEET = "WITH " + SHEET_ERRORS + "SELECT sample, fastq_1, rule FROM errors"

GROUP_SAMPLE_RUNS = "WITH " + SHEET_ERRORS + """,
valid AS (
  SELECT DISTINCT sample, fastq_1, fastq_2, merge_name, plate, cond_group, donor, tissue
  FROM lines WHERE line_id NOT IN (SELECT line_id FROM errors)
)
SELECT sample, bool_and(fastq_2 IS NULL) AS single_end,
       list_filter(flatten(list([fastq_1, fastq_2] ORDER BY fastq_1, fastq_2)), lambda f: f IS NOT NULL) AS files,
       CAST(count(*) AS BIGINT) AS n_runs,
       string_agg(DISTINCT merge_name, ',' ORDER BY merge_name) AS merge_name,
       string_agg(DISTINCT cond_group, ',' ORDER BY cond_group) AS cond_group,
       string_agg(DISTINCT donor, ',' ORDER BY donor) AS donor,
       string_agg(DISTINCT tissue, ',' ORDER BY tissue) AS tissue,
       string_agg(DISTINCT plate, ',' ORDER BY plate) AS plate
FROM valid GROUP BY sample
"""

# Delivered matrix text files parsed into long nonzero counts.
MATRIX_STEPS = r"""
ml AS (SELECT DISTINCT * FROM mtx_lines),
body AS (
  SELECT sample, matrix_type, aligner, line_no, line,
         row_number() OVER (PARTITION BY sample, matrix_type ORDER BY line_no) AS k
  FROM ml WHERE file_name = 'matrix.mtx' AND NOT starts_with(line, '%')
),
entries AS (
  SELECT sample, matrix_type, aligner, string_split_regex(trim(line), '\s+') AS f FROM body WHERE k > 1
),
cells AS (
  SELECT sample, matrix_type, row_number() OVER (PARTITION BY sample, matrix_type ORDER BY line_no) AS idx,
         regexp_replace(line, '-1$', '') AS barcode
  FROM ml WHERE file_name = 'barcodes.tsv'
),
genes AS (
  SELECT sample, matrix_type, row_number() OVER (PARTITION BY sample, matrix_type ORDER BY line_no) AS idx,
         split_part(line, chr(9), 1) AS gene_ref
  FROM ml WHERE file_name = 'features.tsv'
),
triples AS (
  SELECT sample, matrix_type,
         CAST(CASE WHEN aligner = 'alevin' THEN f[1] ELSE f[2] END AS BIGINT) AS cell_idx,
         CAST(CASE WHEN aligner = 'alevin' THEN f[2] ELSE f[1] END AS BIGINT) AS gene_idx,
         CAST(f[3] AS DOUBLE) AS v
  FROM entries
),
long AS (
  SELECT t.sample, t.matrix_type, c.barcode, g.gene_ref, sum(t.v) AS value
  FROM triples t
  JOIN cells c ON c.sample = t.sample AND c.matrix_type = t.matrix_type AND c.idx = t.cell_idx
  JOIN genes g ON g.sample = t.sample AND g.matrix_type = t.matrix_type AND g.idx = t.gene_idx
  GROUP BY t.sample, t.matrix_type, c.barcode, g.gene_ref
  HAVING sum(t.v) <> 0
)
"""

READ_COUNT_MATRICES = "WITH " + MATRIX_STEPS + "SELECT sample, matrix_type, barcode, gene_ref, value FROM long"

CONCAT_SAMPLES_INNER = "WITH " + MATRIX_STEPS + """,
filt AS (SELECT * FROM long WHERE matrix_type = 'filtered'),
shared AS (
  SELECT gene_ref FROM filt GROUP BY gene_ref
  HAVING count(DISTINCT sample) = (SELECT count(DISTINCT sample) FROM filt)
)
SELECT barcode || '_' || sample AS cell_id, sample, gene_ref, value FROM filt
WHERE gene_ref IN (SELECT gene_ref FROM shared)
"""

FASTQ_FILE_SUMMARY = """
WITH r AS (
  SELECT file_name, seq, qual,
         length(qual) <> length(seq) OR NOT starts_with(header, '@') AS bad,
         list_avg(list_transform(string_split(qual, ''), lambda c: ascii(c) - 33)) AS mq,
         length(seq) - length(regexp_replace(upper(seq), '[GC]', '', 'g')) AS n_gc,
         length(seq) - length(regexp_replace(upper(seq), '[ACGT]', '', 'g')) AS n_acgt,
         length(seq) - length(regexp_replace(upper(seq), 'N', '', 'g')) AS n_n
  FROM fastq_records
)
SELECT file_name, CAST(count(*) AS BIGINT) AS n_reads, CAST(count(*) FILTER (WHERE bad) AS BIGINT) AS malformed,
       CAST(min(length(seq)) AS INTEGER) AS min_len, CAST(max(length(seq)) AS INTEGER) AS max_len,
       avg(mq) FILTER (WHERE NOT bad) AS mean_read_q,
       sum(n_gc) / sum(n_acgt) AS gc, sum(n_n) / sum(length(seq)) AS n_share,
       CAST(count(*) FILTER (WHERE NOT bad AND mq < 20) AS BIGINT) AS low_q_reads
FROM r GROUP BY file_name
"""

FASTQ_DUPLICATION_LEVELS = """
WITH per AS (SELECT file_name, seq, count(*) AS copies FROM fastq_records GROUP BY file_name, seq),
tot AS (SELECT file_name, count(*) AS t FROM fastq_records GROUP BY file_name),
lv AS (
  SELECT file_name, copies,
         CASE WHEN copies < 10 THEN CAST(copies AS VARCHAR) WHEN copies < 50 THEN '10-49'
              WHEN copies < 100 THEN '50-99' WHEN copies < 500 THEN '100-499' ELSE '500+' END AS level
  FROM per
)
SELECT lv.file_name, level, CAST(count(*) AS BIGINT) AS n_sequences, CAST(sum(copies) AS BIGINT) AS n_reads,
       sum(copies) / any_value(t) AS share_reads
FROM lv JOIN tot USING (file_name) GROUP BY lv.file_name, level
"""


# The quality-control filter of each sample, in its fixed order.
FILTER_STEPS = COUNTING_STEPS + r""",
c_all AS (
  SELECT cell_id, any_value(sample) AS sample, count(*) FILTER (WHERE value > 0) AS ng, sum(value) AS tot
  FROM x GROUP BY cell_id
),
c_genes AS (SELECT * FROM c_all WHERE ng >= 10),
c_counts AS (SELECT * FROM c_genes WHERE tot >= 20),
x_cells AS (SELECT * FROM x WHERE cell_id IN (SELECT cell_id FROM c_counts)),
kept_genes AS (
  SELECT sample, gene_key FROM x_cells WHERE value > 0 GROUP BY sample, gene_key HAVING count(DISTINCT cell_id) >= 3
),
x_genes AS (SELECT x_cells.* FROM x_cells JOIN kept_genes USING (sample, gene_key)),
iqr AS (
  SELECT sample, quantile_cont(tot, 0.25) AS q1, quantile_cont(tot, 0.75) AS q3 FROM c_counts GROUP BY sample
),
c_now AS (
  SELECT g.cell_id, any_value(g.sample) AS sample, sum(g.value) AS tot,
         sum(CASE WHEN f.mt THEN g.value ELSE 0 END) AS mt
  FROM x_genes g LEFT JOIN flags f USING (gene_key) GROUP BY g.cell_id
),
c_kept AS (
  SELECT c.cell_id FROM c_now c JOIN iqr USING (sample)
  WHERE c.tot <= iqr.q3 + 2 * (iqr.q3 - iqr.q1) AND c.tot > 0 AND 100 * c.mt / c.tot < 20
),
filtered AS (SELECT cell_id, sample, gene_key, value FROM x_genes WHERE cell_id IN (SELECT cell_id FROM c_kept)),
filtered_qc AS (
  SELECT g.cell_id, any_value(g.sample) AS sample, count(*) FILTER (WHERE g.value > 0) AS n_genes_by_counts,
         sum(g.value) AS total_counts, 100 * sum(CASE WHEN f.mt THEN g.value ELSE 0 END) / sum(g.value) AS pct_counts_mt
  FROM filtered g LEFT JOIN flags f USING (gene_key) GROUP BY g.cell_id
)
"""

FILTER_STEP_REPORT = "WITH " + FILTER_STEPS + """,
s3 AS (SELECT c.*, coalesce(n.tot, 0) AS now, n.mt FROM c_counts c LEFT JOIN c_now n USING (cell_id)),
s4 AS (SELECT s3.* FROM s3 JOIN iqr USING (sample) WHERE now <= q3 + 2 * (q3 - q1)),
s5 AS (SELECT * FROM s4 QUALIFY ng < quantile_cont(ng, 0.98) OVER (PARTITION BY sample) - 1e-9),
s6 AS (SELECT * FROM s5 QUALIFY ng > quantile_cont(ng, 0.02) OVER (PARTITION BY sample) + 1e-9),
s7 AS (SELECT * FROM s6 WHERE now > 0 AND 100 * mt / now < 20),
left_over AS (
  SELECT 0 AS step_no, 'input' AS step, cell_id FROM c_all UNION ALL SELECT 1, 'min_genes', cell_id FROM c_genes
  UNION ALL SELECT 2, 'min_counts', cell_id FROM c_counts UNION ALL SELECT 3, 'min_cells', cell_id FROM s3
  UNION ALL SELECT 4, 'iqr', cell_id FROM s4 UNION ALL SELECT 5, 'quantile_upper', cell_id FROM s5
  UNION ALL SELECT 6, 'quantile_lower', cell_id FROM s6 UNION ALL SELECT 7, 'pct_mt', cell_id FROM s7
),
grid AS (SELECT DISTINCT c.sample, l.step_no, l.step FROM c_all c, (SELECT DISTINCT step_no, step FROM left_over
  UNION SELECT * FROM (VALUES (1, 'min_genes'), (2, 'min_counts'), (3, 'min_cells'), (4, 'iqr'), (5, 'quantile_upper'), (6, 'quantile_lower'), (7, 'pct_mt'))) l),
n AS (SELECT c.sample, l.step_no, count(*) AS n_cells FROM left_over l JOIN c_all c USING (cell_id) GROUP BY ALL),
m AS (
  SELECT x.sample, l.step_no, count(DISTINCT x.gene_key) AS n_genes, sum(x.value) AS total_counts
  FROM left_over l JOIN x USING (cell_id) LEFT JOIN kept_genes k ON k.sample = x.sample AND k.gene_key = x.gene_key
  WHERE x.value <> 0 AND (l.step_no < 3 OR k.gene_key IS NOT NULL) GROUP BY ALL
)
SELECT g.sample, CAST(g.step_no AS INTEGER) AS step_no, g.step, coalesce(n_cells, 0) AS n_cells, coalesce(n_genes, 0) AS n_genes,
       CAST(coalesce(total_counts, 0) AS DOUBLE) AS total_counts
FROM grid g LEFT JOIN n USING (sample, step_no) LEFT JOIN m USING (sample, step_no)
"""

MERGE_GENE_TABLES = r"""
WITH f AS (
  SELECT matrix_type, sample, line_no, string_split(line, chr(9)) AS p FROM mtx_lines WHERE file_name = 'features.tsv'
),
g AS (SELECT matrix_type, sample, p[1] AS gene_ref, p[2] AS gene_symbol, p[3] AS feature_type FROM f
      QUALIFY row_number() OVER (PARTITION BY matrix_type, sample, p[1] ORDER BY line_no) = 1),
has AS (SELECT matrix_type, sample, max(len(p)) >= 2 AS s, max(len(p)) >= 3 AS t FROM f GROUP BY ALL),
common AS (
  SELECT matrix_type, gene_ref FROM g GROUP BY matrix_type, gene_ref
  HAVING count(*) = (SELECT count(*) FROM has WHERE has.matrix_type = g.matrix_type)
),
told AS (SELECT g.*, has.s, has.t FROM g JOIN common USING (matrix_type, gene_ref) JOIN has USING (matrix_type, sample)),
each AS (
  SELECT matrix_type, gene_ref, max(gene_symbol) FILTER (WHERE s) AS gene_symbol, max(feature_type) FILTER (WHERE t) AS feature_type,
         count(DISTINCT coalesce('=' || gene_symbol, '')) FILTER (WHERE s) AS ns, count(DISTINCT coalesce('=' || feature_type, '')) FILTER (WHERE t) AS nt
  FROM told GROUP BY ALL
)
SELECT matrix_type, gene_ref, CASE WHEN max(ns) OVER w <= 1 THEN gene_symbol END AS gene_symbol,
       CASE WHEN max(nt) OVER w <= 1 THEN feature_type END AS feature_type
FROM each WINDOW w AS (PARTITION BY matrix_type)
"""

FILTER_CELLS_AND_GENES = "WITH " + FILTER_STEPS + "SELECT cell_id, sample, gene_key, value FROM filtered"

NORMALIZE_LOG = "WITH " + FILTER_STEPS + """,
tot AS (SELECT cell_id, sum(value) AS t FROM filtered GROUP BY cell_id)
SELECT f.cell_id, f.gene_key, f.value AS count, ln(1 + f.value * 10000 / t.t) AS value
FROM filtered f JOIN tot t USING (cell_id) WHERE t.t > 0
"""

FILTERED_SAMPLE_SUMMARY = "WITH " + FILTER_STEPS + """,
raw_genes AS (SELECT sample, count(DISTINCT gene_key) AS n_genes FROM x WHERE value > 0 GROUP BY sample),
raw AS (
  SELECT q.sample, count(*) FILTER (WHERE n_genes_by_counts > 0) AS n_cells, any_value(r.n_genes) AS n_genes
  FROM cell_qc q JOIN raw_genes r USING (sample) GROUP BY q.sample
),
kept_g AS (SELECT sample, count(DISTINCT gene_key) AS n_genes FROM filtered GROUP BY sample),
kept AS (
  SELECT q.sample, CAST(count(*) AS BIGINT) AS n_cells, CAST(any_value(k.n_genes) AS BIGINT) AS n_genes,
         median(n_genes_by_counts) AS median_genes_per_cell, median(pct_counts_mt) AS median_pct_mt
  FROM filtered_qc q JOIN kept_g k USING (sample) GROUP BY q.sample
)
SELECT k.sample, k.n_cells, k.n_genes, k.n_cells / r.n_cells AS frac_cells, k.n_genes / r.n_genes AS frac_genes,
       k.median_genes_per_cell, k.median_pct_mt,
       CAST(k.n_cells AS VARCHAR) || ' (' || CAST(CAST(round(100 * k.n_cells / r.n_cells) AS BIGINT) AS VARCHAR) || '%)' AS cells_text
FROM kept k JOIN raw r USING (sample)
"""

QC_SCATTER_BINS = "WITH " + COUNTING_STEPS + """
SELECT sample, CAST(floor(log10(total_counts) / 0.1) AS INTEGER) AS x_bin,
       CAST(floor(log10(n_genes_by_counts) / 0.1) AS INTEGER) AS y_bin,
       CAST(count(*) AS BIGINT) AS n_cells, avg(100 * total_counts_mt / total_counts) AS mean_pct_mt
FROM cell_qc WHERE total_counts > 0 GROUP BY ALL
"""

QC_DISTRIBUTION_TABLE = "WITH " + FILTER_STEPS + """,
stages AS (
  SELECT 'raw' AS stage, sample, CAST(n_genes_by_counts AS DOUBLE) AS n_genes_by_counts, total_counts,
         100 * total_counts_mt / total_counts AS pct_counts_mt
  FROM cell_qc
  UNION ALL
  SELECT 'filtered', sample, CAST(n_genes_by_counts AS DOUBLE), total_counts, pct_counts_mt FROM filtered_qc
),
long AS (
  UNPIVOT stages ON n_genes_by_counts, total_counts, pct_counts_mt INTO NAME metric VALUE v
)
SELECT stage, sample, metric, CAST(count(v) AS BIGINT) AS n, min(v) AS min, quantile_cont(v, 0.05) AS q05,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q75,
       quantile_cont(v, 0.95) AS q95, max(v) AS max, avg(v) AS mean
FROM long GROUP BY stage, sample, metric
"""

FILTER_GENE_MODELS_BY_GENOME = r"""
WITH names AS (SELECT DISTINCT regexp_extract(header, '^>(\S+)', 1) AS contig FROM genome_contigs)
SELECT seqname, source, feature, start_pos, end_pos, score, strand, frame, attributes
FROM gene_models WHERE NOT starts_with(seqname, '#') AND seqname IN (SELECT contig FROM names)
"""

TRANSCRIPT_TO_GENE = r"""
WITH tx AS (
  SELECT CASE WHEN regexp_matches(attributes, '(^|;)\s*transcript_id\s+"')
              THEN regexp_extract(attributes, '(^|;)\s*transcript_id\s+"([^"]*)"', 2) END AS transcript_id,
         CASE WHEN regexp_matches(attributes, '(^|;)\s*gene_id\s+"')
              THEN regexp_extract(attributes, '(^|;)\s*gene_id\s+"([^"]*)"', 2) END AS gene_id,
         CASE WHEN regexp_matches(attributes, '(^|;)\s*gene_name\s+"')
              THEN regexp_extract(attributes, '(^|;)\s*gene_name\s+"([^"]*)"', 2) END AS gene_name
  FROM gene_models WHERE NOT starts_with(seqname, '#') AND feature = 'transcript'
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY transcript_id ORDER BY gene_id NULLS LAST, gene_name NULLS LAST) AS r
  FROM tx WHERE transcript_id IS NOT NULL
)
SELECT transcript_id, gene_id, gene_name FROM ranked WHERE r = 1
"""

# Aligned blocks and skipped gaps of every alignment row, from its CIGAR.
CIGAR_STEPS = r"""
aln AS (SELECT row_number() OVER () AS aid, * FROM alignments),
ops AS (
  SELECT aid, sample, seqname, read_key, n_hits, start_pos,
         unnest(regexp_extract_all(cigar, '\d+[MIDNSHP=X]')) AS op,
         unnest(generate_series(1, len(regexp_extract_all(cigar, '\d+[MIDNSHP=X]')))) AS k
  FROM aln
),
typed AS (SELECT *, CAST(left(op, length(op) - 1) AS BIGINT) AS l, right(op, 1) AS t FROM ops),
placed AS (
  SELECT *,
         start_pos + coalesce(sum(CASE WHEN t IN ('M', 'N', 'D', '=', 'X') THEN l ELSE 0 END)
           OVER (PARTITION BY aid ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS ref_start,
         coalesce(sum(CASE WHEN t IN ('M', '=', 'X') THEN l ELSE 0 END)
           OVER (PARTITION BY aid ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS m_before,
         sum(CASE WHEN t IN ('M', '=', 'X') THEN l ELSE 0 END) OVER (PARTITION BY aid) AS m_total
  FROM typed
)
"""

SPLICE_JUNCTIONS = "WITH " + CIGAR_STEPS + """
SELECT sample, seqname, ref_start AS intron_start, ref_start + l - 1 AS intron_end,
       CAST(count(DISTINCT read_key) FILTER (WHERE n_hits = 1) AS BIGINT) AS unique_reads,
       CAST(count(DISTINCT read_key) FILTER (WHERE n_hits > 1) AS BIGINT) AS multi_reads,
       CAST(max(least(m_before, m_total - m_before)) AS INTEGER) AS max_overhang
FROM placed WHERE t = 'N' GROUP BY ALL
"""

READ_GENE_STEPS = CIGAR_STEPS + r""",
blocks AS (
  SELECT DISTINCT read_key, sample, seqname, ref_start AS b_start, ref_start + l - 1 AS b_end
  FROM placed WHERE t IN ('M', '=', 'X') AND n_hits = 1
),
models AS (
  SELECT DISTINCT seqname, feature, start_pos, end_pos,
         regexp_extract(attributes, '(^|;)\s*gene_id\s+"([^"]*)"', 2) AS gene_id
  FROM gene_models
  WHERE NOT starts_with(seqname, '#') AND feature IN ('exon', 'gene')
    AND regexp_matches(attributes, '(^|;)\s*gene_id\s+"')
),
hits AS (
  SELECT DISTINCT b.read_key, CASE WHEN m.feature = 'exon' THEN 'exon' ELSE 'gene_body' END AS mode, b.sample, m.gene_id
  FROM blocks b JOIN models m ON b.seqname = m.seqname AND b.b_start <= m.end_pos AND b.b_end >= m.start_pos
),
assigned AS (
  SELECT read_key, mode, min(sample) AS sample, min(gene_id) AS gene_id FROM hits
  GROUP BY read_key, mode HAVING count(DISTINCT gene_id) = 1
)
"""

ASSIGN_READS_TO_GENES = "WITH " + READ_GENE_STEPS + "SELECT read_key, mode, sample, gene_id FROM assigned"

COUNT_PLATE_READS = "WITH " + READ_GENE_STEPS + """,
plates AS (SELECT sample_id AS sample, min(sample_plate) AS plate FROM plate_sheet GROUP BY sample_id)
SELECT a.sample, p.plate, a.gene_id, CAST(count(DISTINCT a.read_key) AS BIGINT) AS n_reads
FROM assigned a JOIN plates p USING (sample) WHERE a.mode = 'exon' GROUP BY ALL
"""


# Base by base: a read is intronic if one of its bases lies in its gene's span and in none of the gene's exons.
SPLICED_UNSPLICED_COUNTS = "WITH " + READ_GENE_STEPS + r""",
gene_of AS (SELECT read_key, coalesce(min(gene_id) FILTER (WHERE mode = 'exon'), min(gene_id)) AS gene_id FROM assigned GROUP BY read_key),
bases AS (
  SELECT DISTINCT b.read_key, b.seqname, g.gene_id, unnest(generate_series(CAST(b.b_start AS BIGINT), CAST(b.b_end AS BIGINT))) AS p
  FROM blocks b JOIN gene_of g USING (read_key)
),
intronic AS (
  SELECT DISTINCT read_key FROM bases b
  WHERE EXISTS (SELECT 1 FROM models m WHERE m.feature = 'gene' AND m.gene_id = b.gene_id AND m.seqname = b.seqname AND b.p BETWEEN m.start_pos AND m.end_pos)
    AND NOT EXISTS (SELECT 1 FROM models m WHERE m.feature = 'exon' AND m.gene_id = b.gene_id AND m.seqname = b.seqname AND b.p BETWEEN m.start_pos AND m.end_pos)
),
tags AS (
  SELECT DISTINCT read_key, sample, left(seq, 16) AS barcode, substr(seq, 17, 12) AS umi FROM fastq_records WHERE mate = 1 AND length(seq) = 28
),
wl AS (SELECT DISTINCT barcode FROM barcode_whitelist),
near AS (
  SELECT t.barcode, min(w.barcode) AS hit FROM (SELECT DISTINCT barcode FROM tags) t JOIN wl w ON hamming(t.barcode, w.barcode) = 1
  GROUP BY t.barcode HAVING count(*) = 1
),
fixed AS (
  SELECT t.sample, t.umi, g.gene_id, t.read_key IN (SELECT read_key FROM intronic) AS intronic,
         CASE WHEN t.barcode IN (SELECT barcode FROM wl) THEN t.barcode ELSE n.hit END AS barcode
  FROM tags t JOIN gene_of g USING (read_key) LEFT JOIN near n ON n.barcode = t.barcode
),
per_gene AS (
  SELECT sample, barcode, umi, gene_id, count(*) AS n, bool_or(intronic) AS intronic FROM fixed WHERE barcode IS NOT NULL GROUP BY ALL
),
won AS (
  SELECT *, rank() OVER (PARTITION BY sample, barcode, umi ORDER BY n DESC) AS r FROM per_gene
  QUALIFY r = 1 AND count(*) OVER (PARTITION BY sample, barcode, umi, n) = 1
)
SELECT sample, barcode, gene_id, CAST(count(*) FILTER (WHERE NOT intronic) AS BIGINT) AS spliced, CAST(count(*) FILTER (WHERE intronic) AS BIGINT) AS unspliced
FROM won GROUP BY ALL
"""

GROUP_TRIMEAN_EXPRESSION = "WITH " + FILTER_STEPS + r""",
tot AS (SELECT cell_id, sum(value) AS t FROM filtered GROUP BY cell_id),
norm AS (
  SELECT f.cell_id, f.gene_key, ln(1 + f.value * 10000 / tot.t) AS value FROM filtered f JOIN tot USING (cell_id)
),
lab AS (SELECT DISTINCT sample, barcode, cell_type FROM cell_labels WHERE cell_type IS NOT NULL),
labelled AS (
  SELECT DISTINCT n.cell_id, l.cell_type AS grp
  FROM (SELECT DISTINCT cell_id, sample FROM filtered) n
  JOIN lab l ON l.sample = n.sample AND l.barcode || '_' || l.sample = n.cell_id
),
symbols AS (
  SELECT ligand AS symbol FROM lr_pairs
  UNION SELECT unnest(string_split(receptor, '_')) FROM lr_pairs
),
signalling AS (SELECT DISTINCT gene_key FROM features WHERE gene_symbol IN (SELECT symbol FROM symbols WHERE symbol <> '')),
grid AS (SELECT c.cell_id, c.grp, g.gene_key FROM labelled c, signalling g),
vals AS (
  SELECT grid.grp, grid.gene_key, coalesce(norm.value, 0) AS v
  FROM grid LEFT JOIN norm ON norm.cell_id = grid.cell_id AND norm.gene_key = grid.gene_key
)
SELECT grp AS "group", gene_key,
       (quantile_cont(v, 0.25) + 2 * quantile_cont(v, 0.5) + quantile_cont(v, 0.75)) / 4 AS trimean,
       CAST(count(*) AS BIGINT) AS n_cells
FROM vals GROUP BY grp, gene_key
"""

CLUSTER_BATCH_PROPORTIONS = "WITH " + COUNTING_STEPS + """,
lab AS (
  SELECT sample, barcode, coalesce(cell_type, 'unlabelled') AS grp
  FROM (SELECT DISTINCT sample, barcode, cell_type FROM cell_labels)
),
labelled AS (SELECT c.sample, l.grp FROM calls c JOIN lab l USING (sample, barcode) WHERE c.is_cell),
per AS (SELECT sample, grp, count(*) AS k FROM labelled GROUP BY sample, grp),
tot AS (SELECT sample, count(*) AS t FROM labelled GROUP BY sample)
SELECT s.sample, g.grp AS "group", CAST(coalesce(per.k, 0) AS BIGINT) AS n_cells, coalesce(per.k, 0) / tot.t AS proportion
FROM (SELECT DISTINCT sample FROM labelled) s
CROSS JOIN (SELECT DISTINCT grp FROM labelled) g
LEFT JOIN per ON per.sample = s.sample AND per.grp = g.grp
JOIN tot ON tot.sample = s.sample
"""


FASTQ_QUALITY_BY_POSITION = """
WITH r AS (SELECT file_name, seq, qual, least(length(seq), length(qual)) AS n FROM fastq_records),
pos AS (SELECT file_name, seq, qual, unnest(generate_series(1, n)) AS position FROM r WHERE n > 0),
b AS (
  SELECT file_name, position, ascii(substr(qual, position, 1)) - 33 AS q, upper(substr(seq, position, 1)) AS base
  FROM pos
)
SELECT file_name, CAST(position AS INTEGER) AS position, CAST(count(*) AS BIGINT) AS n_bases, avg(q) AS mean_q,
       quantile_cont(q, 0.5) AS median_q, quantile_cont(q, 0.25) AS q25, quantile_cont(q, 0.75) AS q75,
       avg(CASE WHEN base = 'A' THEN 1.0 ELSE 0.0 END) AS frac_a, avg(CASE WHEN base = 'C' THEN 1.0 ELSE 0.0 END) AS frac_c,
       avg(CASE WHEN base = 'G' THEN 1.0 ELSE 0.0 END) AS frac_g, avg(CASE WHEN base = 'T' THEN 1.0 ELSE 0.0 END) AS frac_t,
       avg(CASE WHEN base = 'N' THEN 1.0 ELSE 0.0 END) AS frac_n
FROM b GROUP BY file_name, position
"""

EXTRACT_TRANSCRIPT_SEQUENCES = r"""
WITH contigs AS (SELECT regexp_extract(header, '^>(\S+)', 1) AS contig, sequence FROM genome_contigs),
lines AS (
  SELECT DISTINCT * FROM gene_models
  WHERE NOT starts_with(seqname, '#') AND feature = 'exon' AND start_pos IS NOT NULL AND end_pos IS NOT NULL
),
ex AS (
  SELECT regexp_extract(attributes, '(^|;)\s*transcript_id\s+"([^"]*)"', 2) AS transcript_id,
         regexp_extract(attributes, '(^|;)\s*gene_id\s+"([^"]*)"', 2) AS gene_id,
         seqname, strand, start_pos, end_pos
  FROM lines WHERE regexp_matches(attributes, '(^|;)\s*transcript_id\s+"')
),
pieces AS (
  SELECT ex.*, substr(c.sequence, CAST(ex.start_pos AS BIGINT), CAST(ex.end_pos - ex.start_pos + 1 AS BIGINT)) AS piece
  FROM ex JOIN contigs c ON c.contig = ex.seqname
),
tx AS (
  SELECT transcript_id, min(gene_id) AS gene_id, min(seqname) AS seqname, min(strand) AS strand,
         string_agg(piece, '' ORDER BY start_pos, end_pos, seqname) AS s
  FROM pieces GROUP BY transcript_id
)
SELECT transcript_id, gene_id, seqname, strand,
       CASE WHEN strand = '-' THEN translate(reverse(s), 'ACGTacgt', 'TGCAtgca') ELSE s END AS sequence,
       CAST(length(s) AS BIGINT) AS length
FROM tx
"""

MULTI_SAMPLE_METRICS = "WITH " + COUNTING_STEPS + """,
samples AS (
  SELECT sample FROM sample_sheet UNION SELECT sample FROM fastq_records UNION SELECT sample FROM umi_records
),
fq AS (
  SELECT sample, CAST(count(*) AS BIGINT) AS n_reads_fastq,
         avg(list_avg(list_transform(string_split(qual, ''), lambda c: ascii(c) - 33))) AS mean_read_q
  FROM fastq_records WHERE mate = 1 GROUP BY sample
),
qz AS (
  SELECT sample, CAST(sum(umi_count) AS BIGINT) AS n_umis FROM counts GROUP BY sample
),
qc AS (
  SELECT sample, CAST(count(*) FILTER (WHERE is_cell) AS BIGINT) AS n_cells,
         median(total) FILTER (WHERE is_cell) AS median_umis_per_cell
  FROM calls GROUP BY sample
),
sq AS (
  SELECT sample, median(n_genes_by_counts) AS median_genes_per_cell,
         median(100 * total_counts_mt / total_counts) AS median_pct_mt
  FROM cell_qc GROUP BY sample
)
SELECT s.sample, fq.n_reads_fastq, fq.mean_read_q, coalesce(qc.n_cells, CASE WHEN qz.sample IS NOT NULL THEN 0 END) AS n_cells,
       qz.n_umis, qc.median_umis_per_cell, sq.median_genes_per_cell, sq.median_pct_mt
FROM samples s LEFT JOIN fq USING (sample) LEFT JOIN qz USING (sample) LEFT JOIN qc USING (sample)
LEFT JOIN sq USING (sample)
"""


COVERAGE_RUNS = "WITH " + CIGAR_STEPS + """,
blocks AS (SELECT sample, seqname, ref_start AS s, ref_start + l - 1 AS e FROM placed WHERE t IN ('M', '=', 'X')),
events AS (
  SELECT sample, seqname, s AS pos, 1 AS d FROM blocks
  UNION ALL SELECT sample, seqname, e + 1, -1 FROM blocks
),
net AS (SELECT sample, seqname, pos, sum(d) AS d FROM events GROUP BY sample, seqname, pos HAVING sum(d) <> 0),
runs AS (
  SELECT sample, seqname, pos, sum(d) OVER (PARTITION BY sample, seqname ORDER BY pos) AS depth,
         lead(pos) OVER (PARTITION BY sample, seqname ORDER BY pos) AS next_pos
  FROM net
)
SELECT sample, seqname, CAST(pos AS BIGINT) AS start_pos, CAST(next_pos - 1 AS BIGINT) AS end_pos,
       CAST(depth AS BIGINT) AS depth
FROM runs WHERE depth > 0
"""

EXPORT_COUNT_MATRIX = "WITH " + COUNTING_STEPS + """,
bidx AS (
  SELECT sample, barcode, row_number() OVER (PARTITION BY sample ORDER BY barcode) AS bi,
         count(*) OVER (PARTITION BY sample) AS nb
  FROM calls WHERE is_cell
),
fidx AS (SELECT *, row_number() OVER (ORDER BY gene_ref) AS gi FROM features),
ent AS (
  SELECT c.sample, b.bi, f.gi, c.umi_count,
         row_number() OVER (PARTITION BY c.sample ORDER BY b.bi, f.gi) AS ei
  FROM counts c JOIN bidx b USING (sample, barcode) JOIN fidx f USING (gene_key)
),
hdr AS (
  SELECT b.sample, any_value(b.nb) AS nb, (SELECT count(*) FROM ent e WHERE e.sample = b.sample) AS ne
  FROM bidx b GROUP BY b.sample
),
lines AS (
  SELECT sample, 'matrix.mtx' AS file_name, 1 AS line_no, '%%MatrixMarket matrix coordinate integer general' AS line FROM hdr
  UNION ALL
  SELECT sample, 'matrix.mtx', 2, CAST((SELECT count(*) FROM features) AS VARCHAR) || ' ' || CAST(nb AS VARCHAR) || ' ' || CAST(ne AS VARCHAR)
  FROM hdr
  UNION ALL
  SELECT sample, 'matrix.mtx', ei + 2, CAST(gi AS VARCHAR) || ' ' || CAST(bi AS VARCHAR) || ' ' || CAST(umi_count AS VARCHAR) FROM ent
  UNION ALL
  SELECT sample, 'barcodes.tsv', bi, barcode FROM bidx
  UNION ALL
  SELECT h.sample, 'features.tsv', f.gi, f.gene_ref || chr(9) || coalesce(f.gene_symbol, f.gene_ref) || chr(9) || f.feature_type
  FROM hdr h, fidx f
)
SELECT sample, file_name, CAST(line_no AS BIGINT) AS line_no, line FROM lines
"""


# Rows equal in every sort key may take their consecutive positions in any order.
SORT_ALIGNMENTS_BY_COORDINATE = """
SELECT sample, CAST(row_number() OVER (PARTITION BY sample ORDER BY seqname, start_pos, end_pos, read_key, cigar) AS BIGINT) AS ord,
       read_key, seqname, start_pos, end_pos, strand, cigar, mapq, n_hits
FROM alignments
"""

QUERIES = {
    "sort_alignments_by_coordinate": SORT_ALIGNMENTS_BY_COORDINATE,
    "coverage_runs": COVERAGE_RUNS,
    "export_count_matrix": EXPORT_COUNT_MATRIX,
    "fastq_quality_by_position": FASTQ_QUALITY_BY_POSITION,
    "extract_transcript_sequences": EXTRACT_TRANSCRIPT_SEQUENCES,
    "multi_sample_metrics": MULTI_SAMPLE_METRICS,
    "group_trimean_expression": GROUP_TRIMEAN_EXPRESSION,
    "cluster_batch_proportions": CLUSTER_BATCH_PROPORTIONS,
    "filter_step_report": FILTER_STEP_REPORT,
    "merge_gene_tables": MERGE_GENE_TABLES,
    "filter_cells_and_genes": FILTER_CELLS_AND_GENES,
    "normalize_log": NORMALIZE_LOG,
    "filtered_sample_summary": FILTERED_SAMPLE_SUMMARY,
    "qc_scatter_bins": QC_SCATTER_BINS,
    "qc_distribution_table": QC_DISTRIBUTION_TABLE,
    "filter_gene_models_by_genome": FILTER_GENE_MODELS_BY_GENOME,
    "transcript_to_gene": TRANSCRIPT_TO_GENE,
    "splice_junctions": SPLICE_JUNCTIONS,
    "assign_reads_to_genes": ASSIGN_READS_TO_GENES,
    "count_plate_reads": COUNT_PLATE_READS,
    "spliced_unspliced_counts": SPLICED_UNSPLICED_COUNTS,
    "correct_barcodes": CORRECT_BARCODES,
    "count_umis": COUNT_UMIS,
    "call_cells": CALL_CELLS,
    "concat_samples_outer": CONCAT_SAMPLES_OUTER,
    "barcode_rank_knee": BARCODE_RANK_KNEE,
    "cell_qc_metrics": CELL_QC_METRICS,
    "gene_qc_metrics": GENE_QC_METRICS,
    "sample_qc_summary": SAMPLE_QC_SUMMARY,
    "top_gene_share": TOP_GENE_SHARE,
    "quant_qc_summary": QUANT_QC_SUMMARY,
    "join_cell_metadata": JOIN_CELL_METADATA,
    "validate_sample_sheet": VALIDATE_SAMPLE_SHEET,
    "group_sample_runs": GROUP_SAMPLE_RUNS,
    "read_count_matrices": READ_COUNT_MATRICES,
    "concat_samples_inner": CONCAT_SAMPLES_INNER,
    "fastq_file_summary": FASTQ_FILE_SUMMARY,
    "fastq_duplication_levels": FASTQ_DUPLICATION_LEVELS,
    "streaming_umi_counts": UMI_TOTALS_PER_GENE,
    "incremental_count_upsert": COUNT_UMIS,
    "flag_genes": FLAG_GENES,
    "fastq_overrepresented": FASTQ_OVERREPRESENTED,
    "unmapped_reads": UNMAPPED_READS,
    "build_plate_samplesheet": BUILD_PLATE_SAMPLESHEET,
}
