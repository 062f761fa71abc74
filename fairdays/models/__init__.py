"""Statistical models of each city's climate and of the source weather feeds."""
