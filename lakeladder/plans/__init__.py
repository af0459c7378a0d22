"""Pipeline stages that apply rules to warehouse tables, and the environments they run in."""
