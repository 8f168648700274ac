"""Road travel costs, router requests and responses, and van route planning and costing."""
