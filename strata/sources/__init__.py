"""Where rows come from and where they go: landing files, bronze tables, the warehouse."""
