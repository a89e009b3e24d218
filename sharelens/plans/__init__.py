"""The retail model: typed lines, star schema, dashboard tables and reports."""
