[CASE WHEN v IN ('true', '1') THEN true WHEN v IN ('false', '0') THEN false END
 FOR v IN [success, suicide, extended]]
