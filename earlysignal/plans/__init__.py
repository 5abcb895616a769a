"""End-to-end jobs composed from the operators: feature builds, model training, reports and stores."""
