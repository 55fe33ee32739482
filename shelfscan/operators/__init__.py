"""DataFrame -> DataFrame operators: markup, layouts, alignment, cleaning, reports, model, crawl."""
