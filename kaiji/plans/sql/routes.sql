(SELECT * FROM (VALUES
  ('010', '030000', 'AnnualSecuritiesReport'), ('010', '030001', 'AnnualSecuritiesReport'),
  ('060', '010000', 'LargeVolumeHoldingReport'), ('060', '010002', 'LargeVolumeHoldingReport'),
  ('060', '020002', 'LargeVolumeHoldingReport'), ('060', '030000', 'LargeVolumeHoldingReport'),
  ('060', '030002', 'LargeVolumeHoldingReport'), ('060', '090001', 'LargeVolumeHoldingReport'),
  ('010', '170000', 'BuybackStatusReport'), ('010', '170001', 'BuybackStatusReport'),
  ('030', '253000', 'BuybackStatusReport'),
  ('040', '020000', 'TenderOfferDocuments'), ('040', '020001', 'TenderOfferDocuments'),
  ('040', '040000', 'TenderOfferDocuments'), ('040', '040001', 'TenderOfferDocuments'),
  ('040', '060007', 'TenderOfferDocuments'), ('040', '060001', 'TenderOfferDocuments'),
  ('050', '020000', 'TenderOfferDocuments'), ('050', '020001', 'TenderOfferDocuments'),
  ('050', '040007', 'TenderOfferDocuments'), ('050', '040001', 'TenderOfferDocuments')
) AS r(ordinanceCode, formCode, documentType))
