"""Plans over whole tables: gold building, business reports, profiles and the pipeline."""
