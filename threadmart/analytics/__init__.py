"""Reports on the star schema and on the archive: activity, scores, authors, links and terms."""
