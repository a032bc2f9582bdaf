"""Reports that classify, age and explain reconciliation breaks between the ledger, gateway and bank."""
