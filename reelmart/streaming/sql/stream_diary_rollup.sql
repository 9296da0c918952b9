SELECT * FROM mart_diary_rollup
