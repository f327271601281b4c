"""DuckDB SQL equivalent of ``ordered_split``, the only non-random split."""

ORDERED_SPLIT = """
SELECT row_id, row_number() OVER (ORDER BY row_id) - 1 AS row_no,
       if(row_no < 4 * count(*) OVER () // 5, 'train', 'validation') AS subset
FROM labelled_flows WHERE split = 'train'"""
