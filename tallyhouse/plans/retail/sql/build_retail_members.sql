WITH drawn AS (
    SELECT k, ('mb_grd:' || k).crc32() % 1000 AS grade_draw FROM (SELECT row_number() OVER () AS k FROM shoppers)
)
SELECT k AS member_id,
       (len(list_filter([30, 130, 400], lambda bound: bound <= grade_draw)) + 1)::INT AS grade_no,
       if(('mb_reg:' || k).crc32() % 100 < 60,
          [1, 9, 4][('mb_cap:' || k).crc32() % 3 + 1], ('mb_all:' || k).crc32() % 17 + 1) AS home_region_id,
       (('mb_by:' || k).crc32() % 55 + 1955)::SMALLINT AS birth_year,
       if(('mb_g:' || k).crc32() % 2 = 0, 'M', 'F') AS gender,
       DATE '2018-01-01' + (('mb_join:' || k).crc32() % 2900)::INT AS joined_at,
       (('mb_opt:' || k).crc32() % 100 < 62)::TINYINT AS marketing_opt_in
FROM drawn
