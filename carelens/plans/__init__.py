"""Tables built from operators: population, silver, gold, analysis and the layer refresh."""
