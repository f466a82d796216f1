{{ranked_searches}}
