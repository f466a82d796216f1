SELECT eventid, nkill, nwound, nkill::BIGINT + nwound AS casualties,
       {{toll}} AS report_casualties, {{severity}} AS severity_level
FROM incident_docs
