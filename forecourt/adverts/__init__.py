"""Domain logic for vehicle adverts: rules, lookups, scraped-page joins and preparation recipes."""
