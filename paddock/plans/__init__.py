"""DataFrame -> DataFrame plans: conformed tables, reports, audits, refresh jobs."""
