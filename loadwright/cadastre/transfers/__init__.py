"""End-to-end transfers of the mirror models into the cadastre."""
