"""Reports on districts, owners, addresses and site lifespans."""
