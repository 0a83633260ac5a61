SELECT row_id,
       nullif(regexp_extract(LOTNO_ADDR,
         '[^\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'), '') AS SIDO
FROM visit_area_info
