"""The hospital data model built from the generic operators: raw, bronze,
silver and gold layers, reports, dashboards, KPIs, audits and the daily run."""
