"""Jobs built from the operators: cleaning, analytics, run-log reports, and the named query catalog."""
