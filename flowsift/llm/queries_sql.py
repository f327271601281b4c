"""DuckDB equivalents of the text processing jobs that can be expressed in SQL."""

JUDGE_DOCUMENT_QUALITY = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text, coalesce(lower(trim(source)), '') AS host,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(coalesce(text, ''), chr(10)), lambda x: regexp_matches(x, '[^\x20\x09-\x0D]')) AS lines
    FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER five AS phrase FROM placed
    WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY count(*) OVER five = 5),
repeated AS (SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT word_no) AS n
    FROM (SELECT doc_id, unnest(range(place, place + 5)) AS word_no FROM repeated) GROUP BY doc_id),
measured AS (
    SELECT doc_id, host, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
        base_failed OR 10 * n_symbols > n_words OR 2 * n_dup_lines > len(lines) AS rule_failed
    FROM texts LEFT JOIN covered USING (doc_id)),
hosts AS (SELECT host, count(*) AS n, count(*) FILTER (rule_failed) AS k FROM measured WHERE host <> '' GROUP BY host),
moments AS (
    SELECT *, avg(k / n) OVER () AS mean, var_samp(k / n) OVER () AS spread, avg(1 / n) OVER () AS noise FROM hosts),
priors AS (
    SELECT *, CASE WHEN spread > 0 AND noise < 1 THEN (spread / (mean * (1 - mean)) - noise) / (1 - noise) END AS rho,
        CASE WHEN rho > 0 THEN least(greatest(1 / rho - 1, 2), 1000) ELSE 1000 END AS strength
    FROM moments),
rates AS (SELECT host, round((k + mean * strength) / (n + strength), 9) AS host_failure_rate FROM priors)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    NOT rule_failed AND coalesce(host_failure_rate <= 0.5, true) AS kept,
    rule_failed, host, host_failure_rate, coalesce(host_failure_rate > 0.5, false) AS host_rejected
FROM measured LEFT JOIN rates USING (host)"""
