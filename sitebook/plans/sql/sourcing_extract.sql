WITH {{enriched_department}}
SELECT {{export_columns}} FROM enriched
