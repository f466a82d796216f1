coalesce(nkill, 0)::BIGINT + coalesce(nwound, 0)
