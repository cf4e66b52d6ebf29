(SELECT * FROM (VALUES
  ('MajorShareholders', 'AnnualSecuritiesReport'), ('ShareholderComposition', 'AnnualSecuritiesReport'),
  ('Officer', 'AnnualSecuritiesReport'), ('SpecifiedInvestment', 'AnnualSecuritiesReport'),
  ('VotingRights', 'AnnualSecuritiesReport'), ('LargeVolumeHoldingReport', 'LargeVolumeHoldingReport'),
  ('BuybackStatusReport', 'BuybackStatusReport'), ('TenderOffer', 'TenderOfferDocuments')
) AS p(product, documentType))
