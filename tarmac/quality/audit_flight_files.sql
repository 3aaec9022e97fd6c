-- Each flight file's header, ragged lines and original.
WITH expected AS (
    SELECT string_split(
        'fl_date,op_carrier,op_carrier_fl_num,origin,dest,crs_dep_time,dep_time,dep_delay,'
        || 'wheels_off,wheels_on,crs_arr_time,arr_time,cancelled,cancellation_code,'
        || 'crs_elapsed_time,actual_elapsed_time,air_time,carrier_delay,weather_delay,nas_delay,'
        || 'security_delay', ','
    ) AS names
),
files AS (
    SELECT file_name, (SELECT names FROM expected) AS names,
        nullif(min(file_name) OVER (PARTITION BY content), file_name) AS copy_of,
        [
            [trim(field, '"') FOR field IN regexp_extract_all(',' || line, ',("[^"]*"|[^,]*)', 1)]
            FOR line IN regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n')
            IF trim(line, ' ') <> ''
        ] AS lines
    FROM flight_files
)
SELECT file_name,
    CASE
        WHEN len(lines) = 0 THEN 'empty'
        WHEN [lower(title) FOR title IN lines[1]] = names THEN 'ok'
        WHEN list_sort([lower(title) FOR title IN lines[1]]) = list_sort(names) THEN 'reordered'
        ELSE 'other'
    END AS header,
    len(lines[2:]) AS data_lines,
    len([1 FOR line IN lines[2:] IF len(line) < 21]) AS short_lines,
    len([1 FOR line IN lines[2:] IF len(line) > 21]) AS long_lines,
    copy_of
FROM files
