WITH {{silver_merge_steps}}
SELECT * FROM final
