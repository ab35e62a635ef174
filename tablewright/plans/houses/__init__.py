"""Jobs on the keyed house sales table, for price regression and zoning classification."""
