SELECT name, unit, kind, start_time, point_time, point_value, "count" AS observation_count,
       temporality, session_id,
       array_to_string([concat(e.key, '=', e.value) FOR e IN entries], ',') AS attributes_text
FROM {point_details}
