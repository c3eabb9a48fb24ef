"""Jobs over the shop tables: marts, replication, reports, analytics and models."""
